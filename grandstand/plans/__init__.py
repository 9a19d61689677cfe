"""Multi-step jobs that load, build, publish and maintain stored tables."""
