"""The registry jobs, composed from the operators.  Every job takes
DataFrames (or a folder of tables) and returns a lazy DataFrame."""
