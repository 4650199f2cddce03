-- Every line of every upload with its unquoted fields. Every other piece between quotes is quoted.
WITH files AS (
    SELECT upload_id,
           regexp_split_to_array(regexp_replace(file_text, '^' || chr(65279), ''), '\r?\n')
               AS lines,
           coalesce(nullif(regexp_extract(lines[1], '[,;\t|]'), ''), ',') AS separator
    FROM partner_uploads
), lines AS (
    SELECT upload_id, separator, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM files
), cut AS (
    SELECT upload_id, line_no, line,
           len(string_split(line, '"')) % 2 = 0 AS has_open_quote,
           string_split(array_to_string(list_transform(string_split(line, '"'),
               lambda part, n: if(n % 2 = 1, replace(part, separator, chr(10)), part)), '"'),
               chr(10)) AS raw_fields
    FROM lines
), unquoted AS (
    SELECT *, list_transform(raw_fields,
               lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM cut
)
SELECT upload_id, this.line_no, this.fields, top.fields AS header,
       this.line_no > 1 AND this.line <> '' AS is_data,
       this.has_open_quote OR len(this.fields) <> len(top.fields) AS is_malformed
FROM unquoted AS this JOIN (SELECT * FROM unquoted WHERE line_no = 1) AS top USING (upload_id)
