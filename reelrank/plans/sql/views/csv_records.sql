SELECT feed, line_id,
    list_transform(
        [record.a, record.b, record.c], lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
    ) AS fields
FROM (
    SELECT *, regexp_extract(
        regexp_replace(raw_line, '\r$', ''),
        '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$',
        ['a', 'b', 'c']
    ) AS record
    FROM file_lines WHERE feed IN ('movies', 'links') AND line_no <> 1
)
WHERE regexp_full_match(fields[1], '\d{1,18}')
