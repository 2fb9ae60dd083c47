-- uses: distinct_candidates
-- DuckDB counts edits in bytes, so each pair of names is first respelt in a one-byte alphabet of its own.
WITH named AS (
    SELECT DISTINCT codempresa, codigocurso, ra, string_split(upper(trim(nome, ' ')), '') AS letters
    FROM distinct_candidates
    WHERE trim(nome, ' ') <> ''
), pairs AS (
    SELECT a.ra AS ra_a, b.ra AS ra_b, a.letters AS ours, b.letters AS theirs,
           list_sort(list_distinct(a.letters || b.letters)) AS alphabet
    FROM named a JOIN named b USING (codempresa, codigocurso)
    WHERE a.ra < b.ra
)
SELECT ra_a, ra_b,
       min(levenshtein(
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN ours], ''),
           array_to_string([chr(list_position(alphabet, letter)) FOR letter IN theirs], '')
       ))::INT AS n_edits
FROM pairs
GROUP BY ra_a, ra_b
HAVING n_edits <= 2
