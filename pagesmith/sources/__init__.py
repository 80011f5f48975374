"""Reading raw inputs and writing archives, staging files and output tables."""
