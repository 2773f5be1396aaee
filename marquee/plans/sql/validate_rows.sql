SELECT * FROM (
SELECT 'title_basics' AS table_name, tconst AS key, 'tconst' AS column_name, tconst AS value,
       CASE WHEN tconst IS NULL THEN 'absent' WHEN tconst IN ('', '\N') THEN 'required' END AS problem
FROM (SELECT DISTINCT * FROM title_basics WHERE tconst <> 'tconst')
UNION ALL
SELECT 'title_basics' AS table_name, tconst AS key, 'titleType' AS column_name, titleType AS value,
       CASE WHEN titleType IS NULL THEN 'absent' END AS problem
FROM (SELECT DISTINCT * FROM title_basics WHERE tconst <> 'tconst')
UNION ALL
SELECT 'title_basics' AS table_name, tconst AS key, 'primaryTitle' AS column_name, primaryTitle AS value,
       CASE WHEN primaryTitle IS NULL THEN 'absent' END AS problem
FROM (SELECT DISTINCT * FROM title_basics WHERE tconst <> 'tconst')
UNION ALL
SELECT 'title_basics' AS table_name, tconst AS key, 'originalTitle' AS column_name, originalTitle AS value,
       CASE WHEN originalTitle IS NULL THEN 'absent' END AS problem
FROM (SELECT DISTINCT * FROM title_basics WHERE tconst <> 'tconst')
UNION ALL
SELECT 'title_basics' AS table_name, tconst AS key, 'isAdult' AS column_name, isAdult AS value,
       CASE WHEN isAdult IS NULL THEN 'absent' WHEN isAdult IN ('', '\N') THEN 'required' WHEN isAdult NOT IN ('', '\N') AND NOT regexp_full_match(isAdult, '-?[0-9]{1,9}') THEN 'bad_number' END AS problem
FROM (SELECT DISTINCT * FROM title_basics WHERE tconst <> 'tconst')
UNION ALL
SELECT 'title_basics' AS table_name, tconst AS key, 'startYear' AS column_name, startYear AS value,
       CASE WHEN startYear IS NULL THEN 'absent' WHEN startYear NOT IN ('', '\N') AND NOT regexp_full_match(startYear, '-?[0-9]{1,9}') THEN 'bad_number' END AS problem
FROM (SELECT DISTINCT * FROM title_basics WHERE tconst <> 'tconst')
UNION ALL
SELECT 'title_basics' AS table_name, tconst AS key, 'endYear' AS column_name, endYear AS value,
       CASE WHEN endYear IS NULL THEN 'absent' WHEN endYear NOT IN ('', '\N') AND NOT regexp_full_match(endYear, '-?[0-9]{1,9}') THEN 'bad_number' END AS problem
FROM (SELECT DISTINCT * FROM title_basics WHERE tconst <> 'tconst')
UNION ALL
SELECT 'title_basics' AS table_name, tconst AS key, 'runtimeMinutes' AS column_name, runtimeMinutes AS value,
       CASE WHEN runtimeMinutes IS NULL THEN 'absent' WHEN runtimeMinutes NOT IN ('', '\N') AND NOT regexp_full_match(runtimeMinutes, '-?[0-9]{1,9}') THEN 'bad_number' END AS problem
FROM (SELECT DISTINCT * FROM title_basics WHERE tconst <> 'tconst')
UNION ALL
SELECT 'title_basics' AS table_name, tconst AS key, 'genres' AS column_name, genres AS value,
       CASE WHEN genres IS NULL THEN 'absent' END AS problem
FROM (SELECT DISTINCT * FROM title_basics WHERE tconst <> 'tconst')
UNION ALL
SELECT 'title_ratings' AS table_name, tconst AS key, 'tconst' AS column_name, tconst AS value,
       CASE WHEN tconst IS NULL THEN 'absent' WHEN tconst IN ('', '\N') THEN 'required' END AS problem
FROM (SELECT DISTINCT * FROM title_ratings WHERE tconst <> 'tconst')
UNION ALL
SELECT 'title_ratings' AS table_name, tconst AS key, 'averageRating' AS column_name, averageRating AS value,
       CASE WHEN averageRating IS NULL THEN 'absent' WHEN averageRating IN ('', '\N') THEN 'required' WHEN averageRating NOT IN ('', '\N') AND NOT regexp_full_match(averageRating, '[0-9]{1,2}([.][0-9])?') THEN 'bad_number' END AS problem
FROM (SELECT DISTINCT * FROM title_ratings WHERE tconst <> 'tconst')
UNION ALL
SELECT 'title_ratings' AS table_name, tconst AS key, 'numVotes' AS column_name, numVotes AS value,
       CASE WHEN numVotes IS NULL THEN 'absent' WHEN numVotes IN ('', '\N') THEN 'required' WHEN numVotes NOT IN ('', '\N') AND NOT regexp_full_match(numVotes, '-?[0-9]{1,9}') THEN 'bad_number' END AS problem
FROM (SELECT DISTINCT * FROM title_ratings WHERE tconst <> 'tconst')
UNION ALL
SELECT 'title_crew' AS table_name, tconst AS key, 'tconst' AS column_name, tconst AS value,
       CASE WHEN tconst IS NULL THEN 'absent' WHEN tconst IN ('', '\N') THEN 'required' END AS problem
FROM (SELECT DISTINCT * FROM title_crew WHERE tconst <> 'tconst')
UNION ALL
SELECT 'title_crew' AS table_name, tconst AS key, 'directors' AS column_name, directors AS value,
       CASE WHEN directors IS NULL THEN 'absent' END AS problem
FROM (SELECT DISTINCT * FROM title_crew WHERE tconst <> 'tconst')
UNION ALL
SELECT 'title_crew' AS table_name, tconst AS key, 'writers' AS column_name, writers AS value,
       CASE WHEN writers IS NULL THEN 'absent' END AS problem
FROM (SELECT DISTINCT * FROM title_crew WHERE tconst <> 'tconst')
UNION ALL
SELECT 'name_basics' AS table_name, nconst AS key, 'nconst' AS column_name, nconst AS value,
       CASE WHEN nconst IS NULL THEN 'absent' WHEN nconst IN ('', '\N') THEN 'required' END AS problem
FROM (SELECT DISTINCT * FROM name_basics WHERE nconst <> 'nconst')
UNION ALL
SELECT 'name_basics' AS table_name, nconst AS key, 'primaryName' AS column_name, primaryName AS value,
       CASE WHEN primaryName IS NULL THEN 'absent' END AS problem
FROM (SELECT DISTINCT * FROM name_basics WHERE nconst <> 'nconst')
UNION ALL
SELECT 'name_basics' AS table_name, nconst AS key, 'birthYear' AS column_name, birthYear AS value,
       CASE WHEN birthYear IS NULL THEN 'absent' WHEN birthYear NOT IN ('', '\N') AND NOT regexp_full_match(birthYear, '-?[0-9]{1,9}') THEN 'bad_number' END AS problem
FROM (SELECT DISTINCT * FROM name_basics WHERE nconst <> 'nconst')
UNION ALL
SELECT 'name_basics' AS table_name, nconst AS key, 'deathYear' AS column_name, deathYear AS value,
       CASE WHEN deathYear IS NULL THEN 'absent' WHEN deathYear NOT IN ('', '\N') AND NOT regexp_full_match(deathYear, '-?[0-9]{1,9}') THEN 'bad_number' END AS problem
FROM (SELECT DISTINCT * FROM name_basics WHERE nconst <> 'nconst')
UNION ALL
SELECT 'name_basics' AS table_name, nconst AS key, 'primaryProfession' AS column_name, primaryProfession AS value,
       CASE WHEN primaryProfession IS NULL THEN 'absent' END AS problem
FROM (SELECT DISTINCT * FROM name_basics WHERE nconst <> 'nconst')
UNION ALL
SELECT 'name_basics' AS table_name, nconst AS key, 'knownForTitles' AS column_name, knownForTitles AS value,
       CASE WHEN knownForTitles IS NULL THEN 'absent' END AS problem
FROM (SELECT DISTINCT * FROM name_basics WHERE nconst <> 'nconst')
)
WHERE problem IS NOT NULL
