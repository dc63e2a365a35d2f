SELECT * FROM components
