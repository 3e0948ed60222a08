"""Statistical models of margins, categories and customers."""
