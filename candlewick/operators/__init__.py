"""DataFrame -> DataFrame operators: candles, bars, indicators, labels, cleaning,
training preparation, model evaluation and reports."""
