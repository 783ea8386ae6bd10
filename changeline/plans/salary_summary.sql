-- Salary sums per job title and department over the good staff records.
WITH rec AS (
  SELECT file, line_no, line,
         regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS f
  FROM staff_lines WHERE line_no > 1
), fields AS (
  SELECT file, line_no, line, len(f) AS nf,
         list_transform(f, lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"')
                                     WHEN x = '' THEN NULL ELSE x END) AS v
  FROM rec
), parsed AS (
  SELECT file, line_no, line, nf, v[1] AS first_name, v[2] AS last_name, v[3] AS job_title,
         v[4] AS department, v[5] AS email, v[6] AS address, v[7] AS phone_number, v[8] AS salary_text,
         v[9] AS password,
         CASE WHEN nf <> 9 THEN 'field_count'
              WHEN v[8] IS NOT NULL AND v[8] <> ''
                   AND NOT (regexp_full_match(v[8], '[+-]?[0-9]+') AND TRY_CAST(v[8] AS BIGINT) IS NOT NULL)
              THEN 'bad_salary' END AS problem
  FROM fields
)
SELECT job_title, department,
       CAST(sum(CASE WHEN salary_text = '' THEN NULL ELSE CAST(salary_text AS BIGINT) END) AS BIGINT) AS sum_salary
FROM parsed WHERE problem IS NULL
GROUP BY ALL
