SELECT plane_id, u, v, coefficient FROM coefficients
