"""Pipeline jobs. Each takes input paths and an output directory, and writes named tables to that directory."""
