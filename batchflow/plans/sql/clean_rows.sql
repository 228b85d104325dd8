-- include: raw_records
SELECT * FROM clean
