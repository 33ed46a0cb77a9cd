WITH pages AS (SELECT page_no, total_pages FROM {{checked_catalog_pages}} WHERE readable),
wanted AS (SELECT unnest(range({{resume_page}}, (SELECT max(total_pages) FROM pages))) AS page_no)
SELECT page_no, (row_number() OVER (ORDER BY page_no) + 2) // 3 AS portion_no,
       (SELECT count(*) FROM pages WHERE pages.page_no = wanted.page_no) AS n_readable
FROM wanted
