-- list_universe: expected result in DuckDB SQL over the input tables.
SELECT coin, CAST(coalesce(lookback_days, 180) AS INTEGER) AS lookback_days FROM assets WHERE in_universe
