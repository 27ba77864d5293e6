"""Models trained on sales history to estimate what the fixed rules only assume.

Models with a ``cutoff`` train only on orders dated before it and report the following year's
actuals alongside each prediction, so every run is also a backtest on held-out data.
"""
