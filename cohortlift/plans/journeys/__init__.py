"""Journeys of targeted clients, from eligibility to reward."""
