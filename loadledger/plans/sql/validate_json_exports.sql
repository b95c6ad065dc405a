SELECT line_id, export_kind, verdict FROM $judged_lines
