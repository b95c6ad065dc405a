"""File readers and writers. All reads use an explicit schema."""
