"""Group currency reporting: exchange rates, conversion, revaluation and rate gaps."""
