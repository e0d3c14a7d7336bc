"""Generic, skew-tolerant DataFrame operators with no review-specific logic."""
