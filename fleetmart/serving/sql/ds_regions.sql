-- uses: dim_region
SELECT region_id, region_name FROM dim_region
