SELECT 'title_basics' AS table_name, c.key, c.copies, v.versions
FROM (SELECT tconst AS key, count(*) AS copies FROM title_basics WHERE tconst <> 'tconst' GROUP BY tconst HAVING count(*) >= 2) c
JOIN (SELECT tconst AS key, count(*) AS versions FROM (SELECT DISTINCT * FROM title_basics WHERE tconst <> 'tconst') GROUP BY tconst) v
  ON v.key = c.key
UNION ALL
SELECT 'title_ratings' AS table_name, c.key, c.copies, v.versions
FROM (SELECT tconst AS key, count(*) AS copies FROM title_ratings WHERE tconst <> 'tconst' GROUP BY tconst HAVING count(*) >= 2) c
JOIN (SELECT tconst AS key, count(*) AS versions FROM (SELECT DISTINCT * FROM title_ratings WHERE tconst <> 'tconst') GROUP BY tconst) v
  ON v.key = c.key
UNION ALL
SELECT 'title_crew' AS table_name, c.key, c.copies, v.versions
FROM (SELECT tconst AS key, count(*) AS copies FROM title_crew WHERE tconst <> 'tconst' GROUP BY tconst HAVING count(*) >= 2) c
JOIN (SELECT tconst AS key, count(*) AS versions FROM (SELECT DISTINCT * FROM title_crew WHERE tconst <> 'tconst') GROUP BY tconst) v
  ON v.key = c.key
UNION ALL
SELECT 'name_basics' AS table_name, c.key, c.copies, v.versions
FROM (SELECT nconst AS key, count(*) AS copies FROM name_basics WHERE nconst <> 'nconst' GROUP BY nconst HAVING count(*) >= 2) c
JOIN (SELECT nconst AS key, count(*) AS versions FROM (SELECT DISTINCT * FROM name_basics WHERE nconst <> 'nconst') GROUP BY nconst) v
  ON v.key = c.key
