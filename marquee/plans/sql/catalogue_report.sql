WITH
tb AS (
    -- titles, lenient reading, one row per distinct data row
    SELECT DISTINCT
        CASE WHEN tconst IN ('', '\N') THEN NULL ELSE tconst END AS tconst,
        CASE WHEN titleType IN ('', '\N') THEN NULL ELSE titleType END AS titleType,
        CASE WHEN primaryTitle IN ('', '\N') THEN NULL ELSE primaryTitle END AS primaryTitle,
        CASE WHEN originalTitle IN ('', '\N') THEN NULL ELSE originalTitle END AS originalTitle,
        CASE WHEN regexp_full_match(isAdult, '-?[0-9]{1,9}') THEN CAST(isAdult AS INTEGER) END AS isAdult,
        CASE WHEN regexp_full_match(startYear, '-?[0-9]{1,9}') THEN CAST(startYear AS INTEGER) END AS startYear,
        CASE WHEN regexp_full_match(endYear, '-?[0-9]{1,9}') THEN CAST(endYear AS INTEGER) END AS endYear,
        CASE WHEN regexp_full_match(runtimeMinutes, '-?[0-9]{1,9}') THEN CAST(runtimeMinutes AS INTEGER) END AS runtimeMinutes,
        CASE WHEN genres IN ('', '\N') THEN NULL ELSE list_filter(string_split(genres, ','), lambda x: x <> '') END AS genres
    FROM title_basics
    WHERE tconst <> 'tconst'
),
tr AS (
    -- ratings, lenient reading: rounded half up to one decimal, null at 100 or more
    SELECT DISTINCT
        CASE WHEN tconst IN ('', '\N') THEN NULL ELSE tconst END AS tconst,
        CASE WHEN regexp_full_match(averageRating, '[0-9]+([.][0-9]+)?') AND TRY_CAST(averageRating AS DECIMAL(38, 18)) < 99.95
             THEN CAST(round(TRY_CAST(averageRating AS DECIMAL(38, 18)), 1) AS DECIMAL(3, 1)) END AS averageRating,
        CASE WHEN regexp_full_match(numVotes, '-?[0-9]{1,9}') THEN CAST(numVotes AS INTEGER) END AS numVotes
    FROM title_ratings
    WHERE tconst <> 'tconst'
),
tc AS (
    -- crew, lenient reading
    SELECT DISTINCT
        CASE WHEN tconst IN ('', '\N') THEN NULL ELSE tconst END AS tconst,
        CASE WHEN directors IN ('', '\N') THEN NULL ELSE list_filter(string_split(directors, ','), lambda x: x <> '') END AS directors,
        CASE WHEN writers IN ('', '\N') THEN NULL ELSE list_filter(string_split(writers, ','), lambda x: x <> '') END AS writers
    FROM title_crew
    WHERE tconst <> 'tconst'
),
nb AS (
    -- people, lenient reading
    SELECT DISTINCT
        CASE WHEN nconst IN ('', '\N') THEN NULL ELSE nconst END AS nconst,
        CASE WHEN primaryName IN ('', '\N') THEN NULL ELSE primaryName END AS primaryName,
        CASE WHEN regexp_full_match(birthYear, '-?[0-9]{1,9}') THEN CAST(birthYear AS INTEGER) END AS birthYear,
        CASE WHEN regexp_full_match(deathYear, '-?[0-9]{1,9}') THEN CAST(deathYear AS INTEGER) END AS deathYear,
        CASE WHEN primaryProfession IN ('', '\N') THEN NULL ELSE list_filter(string_split(primaryProfession, ','), lambda x: x <> '') END AS primaryProfession,
        CASE WHEN knownForTitles IN ('', '\N') THEN NULL ELSE list_filter(string_split(knownForTitles, ','), lambda x: x <> '') END AS knownForTitles
    FROM name_basics
    WHERE nconst <> 'nconst'
),
named AS (
    SELECT DISTINCT nconst, primaryName AS name FROM nb WHERE primaryName IS NOT NULL
),
growth AS (
    SELECT genre,
           count(*) FILTER (WHERE startYear BETWEEN 1990 AND 2000) AS "before",
           count(*) FILTER (WHERE startYear BETWEEN 2010 AND 2020) AS "after",
           count(*) FILTER (WHERE startYear BETWEEN 2010 AND 2020)
             - count(*) FILTER (WHERE startYear BETWEEN 1990 AND 2000) AS growth
    FROM (
        SELECT DISTINCT tconst, startYear, unnest(genres) AS genre
        FROM tb
        WHERE titleType IN ('movie', 'tvSeries') AND len(genres) > 0
          AND (startYear BETWEEN 1990 AND 2000 OR startYear BETWEEN 2010 AND 2020)
    )
    GROUP BY genre
),
rows AS (
    SELECT DISTINCT tconst, decade, genre, averageRating, numVotes
    FROM (
        SELECT t.tconst, t.startYear - t.startYear % 10 AS decade, unnest(t.genres) AS genre,
               r.averageRating, r.numVotes
        FROM tb t
        JOIN tr r ON r.tconst = t.tconst
        WHERE t.startYear BETWEEN 1900 AND 2029 AND len(t.genres) > 0
          AND r.averageRating IS NOT NULL AND r.numVotes IS NOT NULL
    )
),
scores AS (
    SELECT CAST(decade AS INTEGER) AS decade, genre, count(*) AS titles,
           CAST(sum(numVotes) AS BIGINT) AS total_votes,
           CASE WHEN sum(numVotes) = 0 THEN NULL
                ELSE CAST(sum(CAST(averageRating * 10 AS HUGEINT) * numVotes) AS DOUBLE)
                     / (CAST(sum(numVotes) AS DOUBLE) * 10.0) END AS weighted_avg
    FROM rows
    GROUP BY decade, genre
),
supported AS (
    SELECT * FROM scores WHERE titles >= 5
),
top3 AS (
    SELECT decade,
           CAST(row_number() OVER (PARTITION BY decade ORDER BY weighted_avg DESC NULLS LAST, genre) AS INTEGER) AS rank,
           genre, weighted_avg
    FROM supported
    QUALIFY rank <= 3
),
qualifying AS (
    SELECT tconst, averageRating, numVotes FROM tr WHERE numVotes >= 10000 AND averageRating > 8.5
),
credits AS (
    SELECT c.tconst, unnest(c.directors) AS nconst,
           CAST(generate_subscripts(c.directors, 1) AS INTEGER) AS position,
           q.averageRating, q.numVotes
    FROM tc c
    JOIN qualifying q ON q.tconst = c.tconst
),
stats AS (
    SELECT nconst, count(*) AS credits,
           CAST(sum(CAST(averageRating * 10 AS BIGINT)) AS DOUBLE) / (CAST(count(*) AS DOUBLE) * 10.0) AS avg_rating
    FROM credits
    GROUP BY nconst
),
top_directors AS (
    SELECT CAST(row_number() OVER (ORDER BY s.avg_rating DESC, n.name, s.nconst) AS INTEGER) AS rank,
           s.nconst, n.name, s.avg_rating
    FROM stats s
    JOIN named n ON n.nconst = s.nconst
    WHERE s.credits >= 3
    QUALIFY rank <= 10
),
window_titles AS (
    SELECT DISTINCT tconst FROM tb
    WHERE startYear BETWEEN 1995 AND 2000 OR startYear BETWEEN 2005 AND 2010 OR startYear BETWEEN 2015 AND 2020
),
members AS (
    SELECT DISTINCT tconst, nconst
    FROM (
        SELECT c.tconst,
               unnest(list_concat(coalesce(c.directors, []::VARCHAR[]), coalesce(c.writers, []::VARCHAR[]))) AS nconst
        FROM tc c
        JOIN window_titles w ON w.tconst = c.tconst
    )
),
contributions AS (
    SELECT nconst, count(*) AS contributions FROM members GROUP BY nconst
),
prolific AS (
    SELECT CAST(row_number() OVER (ORDER BY c.contributions DESC, n.name, c.nconst) AS INTEGER) AS rank,
           c.nconst, n.name, c.contributions
    FROM contributions c
    JOIN named n ON n.nconst = c.nconst
    QUALIFY rank <= 10
)
SELECT 'genre_growth' AS question, CAST(NULL AS INTEGER) AS decade, rank, genre AS item,
       CAST(NULL AS VARCHAR) AS label, CAST(growth AS DOUBLE) AS value
FROM (SELECT CAST(row_number() OVER (ORDER BY growth DESC, genre) AS INTEGER) AS rank, genre, growth
      FROM growth QUALIFY rank <= 5)
UNION ALL
SELECT 'top_genres_by_decade', decade, rank, genre, NULL, weighted_avg FROM top3
UNION ALL
SELECT 'top_directors', NULL, rank, nconst, name, avg_rating FROM top_directors
UNION ALL
SELECT 'prolific_crew', NULL, rank, nconst, name, CAST(contributions AS DOUBLE) FROM prolific
