"""Multi-step jobs that persist or publish their results."""
