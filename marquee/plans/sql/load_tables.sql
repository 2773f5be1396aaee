SELECT 'title_basics' AS table_name,
       (SELECT count(*) FROM title_basics) AS rows_read,
       (SELECT count(*) FROM title_basics WHERE tconst = 'tconst') AS header_lines,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM title_basics WHERE tconst <> 'tconst'   AND tconst IS NOT NULL   AND titleType IS NOT NULL   AND primaryTitle IS NOT NULL   AND originalTitle IS NOT NULL   AND isAdult IS NOT NULL   AND startYear IS NOT NULL   AND endYear IS NOT NULL   AND runtimeMinutes IS NOT NULL   AND genres IS NOT NULL   AND tconst NOT IN ('', '\N')   AND isAdult NOT IN ('', '\N')   AND (isAdult IN ('', '\N') OR regexp_full_match(isAdult, '-?[0-9]{1,9}'))   AND (startYear IN ('', '\N') OR regexp_full_match(startYear, '-?[0-9]{1,9}'))   AND (endYear IN ('', '\N') OR regexp_full_match(endYear, '-?[0-9]{1,9}'))   AND (runtimeMinutes IN ('', '\N') OR regexp_full_match(runtimeMinutes, '-?[0-9]{1,9}')))) AS rows_loaded,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM title_basics WHERE tconst <> 'tconst')) -
       (SELECT count(*) FROM (SELECT DISTINCT * FROM title_basics WHERE tconst <> 'tconst'   AND tconst IS NOT NULL   AND titleType IS NOT NULL   AND primaryTitle IS NOT NULL   AND originalTitle IS NOT NULL   AND isAdult IS NOT NULL   AND startYear IS NOT NULL   AND endYear IS NOT NULL   AND runtimeMinutes IS NOT NULL   AND genres IS NOT NULL   AND tconst NOT IN ('', '\N')   AND isAdult NOT IN ('', '\N')   AND (isAdult IN ('', '\N') OR regexp_full_match(isAdult, '-?[0-9]{1,9}'))   AND (startYear IN ('', '\N') OR regexp_full_match(startYear, '-?[0-9]{1,9}'))   AND (endYear IN ('', '\N') OR regexp_full_match(endYear, '-?[0-9]{1,9}'))   AND (runtimeMinutes IN ('', '\N') OR regexp_full_match(runtimeMinutes, '-?[0-9]{1,9}')))) AS rows_rejected
UNION ALL
SELECT 'title_ratings' AS table_name,
       (SELECT count(*) FROM title_ratings) AS rows_read,
       (SELECT count(*) FROM title_ratings WHERE tconst = 'tconst') AS header_lines,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM title_ratings WHERE tconst <> 'tconst'   AND tconst IS NOT NULL   AND averageRating IS NOT NULL   AND numVotes IS NOT NULL   AND tconst NOT IN ('', '\N')   AND averageRating NOT IN ('', '\N')   AND numVotes NOT IN ('', '\N')   AND (numVotes IN ('', '\N') OR regexp_full_match(numVotes, '-?[0-9]{1,9}'))   AND (averageRating IN ('', '\N') OR regexp_full_match(averageRating, '[0-9]{1,2}([.][0-9])?')))) AS rows_loaded,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM title_ratings WHERE tconst <> 'tconst')) -
       (SELECT count(*) FROM (SELECT DISTINCT * FROM title_ratings WHERE tconst <> 'tconst'   AND tconst IS NOT NULL   AND averageRating IS NOT NULL   AND numVotes IS NOT NULL   AND tconst NOT IN ('', '\N')   AND averageRating NOT IN ('', '\N')   AND numVotes NOT IN ('', '\N')   AND (numVotes IN ('', '\N') OR regexp_full_match(numVotes, '-?[0-9]{1,9}'))   AND (averageRating IN ('', '\N') OR regexp_full_match(averageRating, '[0-9]{1,2}([.][0-9])?')))) AS rows_rejected
UNION ALL
SELECT 'title_crew' AS table_name,
       (SELECT count(*) FROM title_crew) AS rows_read,
       (SELECT count(*) FROM title_crew WHERE tconst = 'tconst') AS header_lines,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM title_crew WHERE tconst <> 'tconst'   AND tconst IS NOT NULL   AND directors IS NOT NULL   AND writers IS NOT NULL   AND tconst NOT IN ('', '\N'))) AS rows_loaded,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM title_crew WHERE tconst <> 'tconst')) -
       (SELECT count(*) FROM (SELECT DISTINCT * FROM title_crew WHERE tconst <> 'tconst'   AND tconst IS NOT NULL   AND directors IS NOT NULL   AND writers IS NOT NULL   AND tconst NOT IN ('', '\N'))) AS rows_rejected
UNION ALL
SELECT 'name_basics' AS table_name,
       (SELECT count(*) FROM name_basics) AS rows_read,
       (SELECT count(*) FROM name_basics WHERE nconst = 'nconst') AS header_lines,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM name_basics WHERE nconst <> 'nconst'   AND nconst IS NOT NULL   AND primaryName IS NOT NULL   AND birthYear IS NOT NULL   AND deathYear IS NOT NULL   AND primaryProfession IS NOT NULL   AND knownForTitles IS NOT NULL   AND nconst NOT IN ('', '\N')   AND (birthYear IN ('', '\N') OR regexp_full_match(birthYear, '-?[0-9]{1,9}'))   AND (deathYear IN ('', '\N') OR regexp_full_match(deathYear, '-?[0-9]{1,9}')))) AS rows_loaded,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM name_basics WHERE nconst <> 'nconst')) -
       (SELECT count(*) FROM (SELECT DISTINCT * FROM name_basics WHERE nconst <> 'nconst'   AND nconst IS NOT NULL   AND primaryName IS NOT NULL   AND birthYear IS NOT NULL   AND deathYear IS NOT NULL   AND primaryProfession IS NOT NULL   AND knownForTitles IS NOT NULL   AND nconst NOT IN ('', '\N')   AND (birthYear IN ('', '\N') OR regexp_full_match(birthYear, '-?[0-9]{1,9}'))   AND (deathYear IN ('', '\N') OR regexp_full_match(deathYear, '-?[0-9]{1,9}')))) AS rows_rejected
