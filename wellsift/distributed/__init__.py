"""Spark utilities shared by the operators, all tolerant of heavy key skew."""
