"""Readers that parse landed provider responses, file drops and telematics reports into DataFrames."""
