"""ML models trained on moderated reviews and viewing behaviour."""
