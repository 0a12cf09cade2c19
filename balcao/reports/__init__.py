"""Business reports: period-over-period comparisons, rankings, channels and orders."""
