-- The rows of `texts`, which the including statement defines, with the `tokens` of their `text`.
-- DuckDB lower-cases letter by letter, so Unicode's two special rules are applied first.
SELECT *,
       regexp_extract_all(
           lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)),
                                '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')),
           '[\p{L}\p{N}_]+') AS tokens
FROM texts
