"""Readers that turn raw registry inputs into DataFrames."""
