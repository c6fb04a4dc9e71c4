"""Turn dirty CSV, XML and JSON sales feeds from several clients into one clean star schema."""

__version__ = "0.1.0"
