-- DuckDB also takes NaN, Infinity and trailing commas for JSON; the pattern rules them out.
CASE WHEN json_valid(t) AND regexp_matches(t, '^\s*\{')
      AND NOT regexp_matches(regexp_replace(t, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[]}]')
     THEN t END
