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
)
SELECT decade, genre, titles, total_votes, weighted_avg FROM scores
