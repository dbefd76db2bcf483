-- With no ids to delete, every activation stays.
SELECT id, municipio_id, spider_name, created_at FROM start_urls
