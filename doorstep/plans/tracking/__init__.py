"""Jobs that process the GPS nodes reported by helpers' phones."""
