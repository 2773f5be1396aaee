WITH
years AS (
    SELECT DISTINCT tconst, CAST(startYear AS INTEGER) AS year
    FROM title_basics
    WHERE tconst <> 'tconst' AND regexp_full_match(startYear, '-?[0-9]{1,9}')
),
members AS (
    SELECT DISTINCT tconst, unnest(string_split(concat_ws(',', nullif(directors, '\N'), nullif(writers, '\N')), ',')) AS nconst
    FROM title_crew
    WHERE tconst <> 'tconst'
),
active AS (
    SELECT nconst, year, count(*) AS titles
    FROM members JOIN years USING (tconst)
    WHERE nconst <> ''
    GROUP BY nconst, year
),
streaks AS (
    SELECT nconst, min(year) AS first_year, max(year) AS last_year, sum(titles) AS titles
    FROM (SELECT *, year - row_number() OVER (PARTITION BY nconst ORDER BY year) AS run FROM active)
    GROUP BY nconst, run
),
longest AS (
    SELECT * FROM streaks
    QUALIFY row_number() OVER (PARTITION BY nconst ORDER BY last_year - first_year DESC, first_year) = 1
),
names AS (
    SELECT DISTINCT nconst, primaryName AS name FROM name_basics WHERE primaryName NOT IN ('', '\N')
)
SELECT nconst, name, first_year, last_year, last_year - first_year + 1 AS years, CAST(titles AS BIGINT) AS titles
FROM longest LEFT JOIN names USING (nconst)
