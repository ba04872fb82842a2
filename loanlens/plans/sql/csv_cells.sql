-- The cells of every data line, with each cell's reading as a date, an integer and a double.
SELECT *,
    [CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') THEN try_cast(cell AS DATE) END FOR cell IN texts] AS dates,
    [CASE WHEN regexp_full_match(cell, '[+-]?\d+') THEN try_cast(cell AS INTEGER) END FOR cell IN texts] AS integers,
    [
        CASE WHEN regexp_full_match(cell, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity')
            THEN try_cast(cell AS DOUBLE) END
        FOR cell IN texts
    ] AS doubles
FROM (
    SELECT *, [
        nullif(CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
        FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS texts
    FROM csv_lines WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
)
