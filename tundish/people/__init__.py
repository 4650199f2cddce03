"""Identity resolution and referral analysis for visitor IDs."""
