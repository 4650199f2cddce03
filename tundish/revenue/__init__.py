"""Visitor acquisition cost and revenue reports. Each cost line and payment is counted once."""
