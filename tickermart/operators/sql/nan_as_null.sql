* REPLACE (
    nullif(open, 'NaN') AS open, nullif(high, 'NaN') AS high, nullif(low, 'NaN') AS low, nullif(close, 'NaN') AS close
)
