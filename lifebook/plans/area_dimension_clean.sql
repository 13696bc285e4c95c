-- area_dimension_clean: DuckDB reference for the job of the same name, over the landing tables as views.
SELECT id, trim(province) AS province, trim(city) AS city, direction FROM area
