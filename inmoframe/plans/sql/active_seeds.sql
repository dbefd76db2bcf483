-- Every activation joined to its municipality's URL.
SELECT s.id AS start_url_id, s.municipio_id, s.spider_name, m.url
FROM start_urls s JOIN municipios m ON m.id = s.municipio_id
