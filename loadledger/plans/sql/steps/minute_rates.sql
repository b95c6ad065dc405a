SELECT *, units / 60 AS unitps FROM $consumed_sides
