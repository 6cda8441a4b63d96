"""Generic DataFrame transformations with no trip- or weather-specific logic."""
