SELECT * EXCLUDE (quoting_is_sound, cells)
FROM typed_csv_rows
WHERE quoting_is_sound AND len(cells) = 14 AND starts_with(id, 'tt')
