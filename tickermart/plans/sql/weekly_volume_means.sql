WITH bars AS (SELECT * FROM staging_bars)
$means_of_bars
