-- Sites per verbatim vendor text.
SELECT oem, count(*) AS site_count FROM sites GROUP BY oem
