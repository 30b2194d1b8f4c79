"""Statistical models of prices: baselines, forecasts, market structure and a trading backtest."""
