"""ledgerline: bond-order positions and valuations on Apache Spark.

Orders arrive on a message bus as JSON. ledgerline validates and types the feeds, splits every
order into signed account allocations ("legs"), nets the legs into windowed and running positions
by security and by account, values positions at the latest earlier price with exact decimals, and
turns Treasury-bill yields into prices, returns and volatility. Every operator is a
``DataFrame -> DataFrame`` function that Catalyst plans; the streaming forms live in
:mod:`ledgerline.streaming`.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
