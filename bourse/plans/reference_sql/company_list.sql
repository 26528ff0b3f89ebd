SELECT DISTINCT company FROM panel
