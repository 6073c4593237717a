"""Statistical models trained on the feeds to complement the fixed inactivity rule."""
