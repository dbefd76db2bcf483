-- Rent-rate key of every distinct stored town text.
SELECT poblacion,
       translate(replace(replace(string_split(lower(poblacion), ', ')[-1], ' ', ''), '''', ''),
                 'àáâäãèéêëìíîïòóôöõùúûüçñÀÁÂÄÃÈÉÊËÌÍÎÏÒÓÔÖÕÙÚÛÜÇÑ’',
                 'aaaaaeeeeiiiiooooouuuucnAAAAAEEEEIIIIOOOOOUUUUCN''') AS town_key
FROM (SELECT DISTINCT poblacion FROM listing_snapshot)
