WITH
series AS (
    SELECT DISTINCT tconst, CAST(startYear AS INTEGER) AS first_year,
           CASE WHEN regexp_full_match(endYear, '-?[0-9]{1,9}') THEN CAST(endYear AS INTEGER) END AS last_year,
           unnest(list_distinct(string_split(genres, ','))) AS genre
    FROM title_basics
    WHERE titleType = 'tvSeries' AND regexp_full_match(startYear, '-?[0-9]{1,9}') AND genres <> '\N'
),
on_air AS (
    -- the number on air can only rise in a year in which a series begins
    SELECT y.genre, y.year, count(DISTINCT s.tconst) AS series
    FROM (SELECT DISTINCT genre, first_year AS year FROM series) y
    JOIN series s ON s.genre = y.genre AND y.year BETWEEN s.first_year AND coalesce(s.last_year, y.year)
    WHERE y.genre <> ''
    GROUP BY y.genre, y.year
)
SELECT genre, CAST(series AS BIGINT) AS series, year AS peak_year
FROM on_air
QUALIFY row_number() OVER (PARTITION BY genre ORDER BY series DESC, year) = 1
