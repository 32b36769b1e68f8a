"""Multi-step jobs: refreshes, snapshots, screening and end-to-end builds."""
