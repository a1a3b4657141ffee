"""Spark-native analytics for lead and onboarding funnels."""
