-- The files hold exactly what the marts hold.
SELECT * FROM build_star_schema
