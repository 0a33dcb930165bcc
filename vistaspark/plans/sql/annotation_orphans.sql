-- Labels whose origin is not an image origin.
SELECT DISTINCT annotation_id, origin, label FROM annotations a
WHERE NOT EXISTS (SELECT 1 FROM images i WHERE i.image.origin = a.origin)
