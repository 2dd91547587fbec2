"""The eight catalog-driven warehouse pipeline steps, and the runner that executes them in order."""
