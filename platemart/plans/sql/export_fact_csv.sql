SELECT array_to_string([coalesce(field, '\N') FOR field IN list_value(*COLUMNS(*))], ',') AS csv_line
FROM $facts_as_text
