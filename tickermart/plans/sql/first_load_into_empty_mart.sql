WITH bars AS ($read_landing_folder)
SELECT *, NULL::TIMESTAMP AS created_at FROM ($means_of_bars)
