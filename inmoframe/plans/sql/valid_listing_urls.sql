-- Distinct submitted URLs of the portal's listing-page form, with their nine-digit id.
SELECT url, CAST(regexp_extract(url, '^https://www\.portal-pisos\.example/inmueble/([0-9]{9})/', 1) AS BIGINT) AS p_id
FROM (SELECT DISTINCT url FROM url_submissions WHERE url IS NOT NULL)
WHERE regexp_matches(url, '^https://www\.portal-pisos\.example/inmueble/[0-9]{9}/')
