"""DataFrame-to-DataFrame operators: rollups, profiles, signals and reports."""
