-- uses: _corpus _cleaning _split _fit_all _features
SELECT d.row_no, d.label, w.class_weight FROM docs d JOIN weights w USING (label)
