"""Training, persistence and scoring for the outperformance and downside models."""
