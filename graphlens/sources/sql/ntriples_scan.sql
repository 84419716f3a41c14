-- Every line of a file that a registry row covers (an equal path, or a '/'-ended prefix),
-- once per covering row, with one trailing carriage return removed.
SELECT d.dataset_id, l.file, l.line_no,
       CASE WHEN suffix(l.value, chr(13)) THEN left(l.value, length(l.value) - 1) ELSE l.value END AS value
FROM nt_lines AS l
JOIN datasets AS d
  ON len(list_filter(d.paths, lambda x: x = l.file OR (suffix(x, '/') AND starts_with(l.file, x)))) > 0
