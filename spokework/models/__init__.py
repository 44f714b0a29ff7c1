"""Models trained on ride data. Each is saved and evaluated on held-out rides."""
