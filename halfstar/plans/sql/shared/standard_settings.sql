SELECT * FROM (VALUES ('ubcf', 80), ('ibcf', 700)) AS standard(method, size)
