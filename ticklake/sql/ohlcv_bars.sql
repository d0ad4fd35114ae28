SELECT market, symbol, freq, start, open, high, low, close, volume, turnover, n_trades FROM b_bars
