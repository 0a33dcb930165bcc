-- Output path per image and whether another image gets the same one.
WITH n AS (
  SELECT image.origin AS origin,
         url_decode(replace(regexp_extract(image.origin, '[^/]*$'), '+', '%2B')) AS name FROM images),
     p AS (SELECT origin, '/out/' || CASE WHEN lower(name) LIKE '%.png' OR lower(name) LIKE '%.bmp'
                                          THEN name ELSE name || '.png' END AS out_path FROM n)
SELECT origin, out_path, count(*) OVER (PARTITION BY out_path) > 1 AS clash FROM p
